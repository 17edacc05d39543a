"""Deliveries: delimited files, ZIP archives, manifests, publication, partition refresh."""
