"""End-to-end jobs that read inputs, compose operators and persist outputs."""
