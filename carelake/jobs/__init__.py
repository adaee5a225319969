"""Jobs that load a lake: refresh stages, their orchestration, and resuming interrupted runs."""
