"""End-to-end pipelines that read a source, run operators, write a target and report results."""
