"""DataFrame-to-DataFrame operators. Column names, thresholds and partition counts are
parameters; every operator composes with ``DataFrame.transform``."""
