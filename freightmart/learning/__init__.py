"""Models of transit time, payment, demand and clients, trained on the cluster."""
