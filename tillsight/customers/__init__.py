"""Customer analytics: transaction cleaning, segmentation, personas and lifetime value."""
