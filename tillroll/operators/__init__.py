"""DataFrame-to-DataFrame business logic of the shop's analytics."""
