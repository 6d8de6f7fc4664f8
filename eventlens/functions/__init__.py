"""Column functions: native Spark expressions for times, windows, hashes, tokens and record text."""
