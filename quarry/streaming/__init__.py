"""Structured Streaming forms of the jobs: replay of tables as ordered file streams, a resumable topic
source, idempotent per-batch sinks and stateful operators that survive restarts from their checkpoint."""
