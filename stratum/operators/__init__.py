"""Generic DataFrame operators, parameterized by key and load-time column."""
