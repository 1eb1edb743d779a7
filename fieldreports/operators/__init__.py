"""DataFrame -> DataFrame operators: facts, weeks, geography, metrics, privacy, calls, ordering."""
