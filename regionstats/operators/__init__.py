"""DataFrame to DataFrame steps, composable with ``DataFrame.transform``."""
