-- The mean of integers, rounded half up to two places in exact arithmetic.
sign(sum($argument)) * ((200 * abs(sum($argument)) + count($argument)) // (2 * count($argument))) / 100.0::DOUBLE
