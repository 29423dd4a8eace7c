"""DataFrame operators: normalisation, gold tables, lookups, audits and change data capture."""
