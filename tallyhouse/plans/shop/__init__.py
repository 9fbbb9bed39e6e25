"""Shop database jobs: replication, the daily sales mart and validated loads."""
