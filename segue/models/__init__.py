"""Train the two models and use them to rank the catalog."""
