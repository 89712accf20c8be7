"""Model dependencies, storage locations and orchestration of the full build."""
