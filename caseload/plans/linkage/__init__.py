"""Record linkage for patients with more than one case notification."""
