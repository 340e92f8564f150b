"""Monthly competitor and market-share reporting on Apache Spark."""
