"""Jobs: each reads named tables from a data folder, composes operators and
returns a DataFrame.  Jobs that store tables take the store folder as an
argument or make a fresh one under the session's checkpoint folder."""
