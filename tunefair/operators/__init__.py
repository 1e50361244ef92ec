"""Generic DataFrame operators. They take column names, so they work on any table."""
