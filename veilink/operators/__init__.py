"""Table-level operators: DataFrame in, DataFrame out, no actions unless noted."""
