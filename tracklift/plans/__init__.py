"""Batch jobs that chain operators and models and write the results. Rerunning a job overwrites its output."""
