"""Binding of run parameters into reference SQL texts.

Reference SQL constants name their parameters as ``{name}``; ``bind``
replaces them with literal values (plain text replacement, so regular
expressions with braces in the SQL stay intact).
"""

from __future__ import annotations


def bind(template: str, **params) -> str:
    out = template
    for k, v in params.items():
        out = out.replace("{" + k + "}", str(v))
    return out
