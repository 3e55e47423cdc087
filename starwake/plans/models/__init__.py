"""The models that SQL users query by name: staging, features, scores, labels and trends."""
