"""End-to-end jobs that turn impression logs into submissions, rankings and experiment results."""
