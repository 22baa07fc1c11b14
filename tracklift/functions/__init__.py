"""Native column expressions. They run in Spark's generated code and never trigger a job."""
