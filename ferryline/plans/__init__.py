"""Jobs that compose operators and write the results to a warehouse in a safe order."""
