"""Table readers and the JSON landing-file source."""
