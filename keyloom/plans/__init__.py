"""End-to-end batch jobs that read input, run the operators and publish the results."""
