"""Multi-step runs: the full model build, incremental merges and stored layouts."""
