"""Small models that are fitted on a bounded sample and then applied by tasks to every row."""
