"""Model features, labels, the shared split and the four MLlib models."""
