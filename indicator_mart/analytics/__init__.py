"""Read-only analyses of the mart and its source feeds."""
