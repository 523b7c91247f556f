"""Jobs: each turns input tables into a result DataFrame, and publishes it where the job requires."""
