"""Generic DataFrame operators that tolerate data skew, even when one key has most of the rows."""
