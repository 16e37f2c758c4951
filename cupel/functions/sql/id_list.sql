-- The distinct ids of a comma-separated list.
list_distinct([id FOR id IN string_split($argument, ',') IF id NOT IN ('', '\N')])
