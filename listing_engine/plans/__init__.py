"""End-to-end jobs and named reports built from the operators."""
