"""DataFrame -> DataFrame operators of the reliability pipeline."""
