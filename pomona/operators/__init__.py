"""DataFrame operators: runs, projections, inventory, feature store, images, inference, reduction."""
