"""Models trained on warehouse data: cancellation risk, buyer segmentation and order forecasting."""
