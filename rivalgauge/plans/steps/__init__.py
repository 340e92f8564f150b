"""Individual report steps exposed as standalone jobs, for tracing a metric back to its inputs."""
