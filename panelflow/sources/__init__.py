"""Table and message sources, and the sinks the jobs write to."""
