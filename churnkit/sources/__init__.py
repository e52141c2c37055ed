"""Reading, validating and writing the raw inputs and the results."""
