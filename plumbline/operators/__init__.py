"""Table operators: DataFrame transformations parameterized by the columns they operate on."""
