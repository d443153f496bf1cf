"""DataFrame -> DataFrame operators of the late-game jobs."""
