"""The business jobs: portfolio report, allowance, replication, snapshots, context."""
