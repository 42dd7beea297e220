"""Train, evaluate, publish and apply the risk models."""
