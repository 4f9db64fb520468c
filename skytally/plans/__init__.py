"""Pipeline jobs that read and update the stores, with steps ordered so they are safe to interrupt and rerun."""
