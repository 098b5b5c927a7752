"""Generic DataFrame operators that work on any table, with caller-specified keys."""
