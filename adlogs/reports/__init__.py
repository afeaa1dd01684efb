"""Reports on campaigns, audiences, spend and the incremental feed."""
