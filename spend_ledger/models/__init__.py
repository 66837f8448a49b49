"""Models for merchant categorization, spend forecasting and household segmentation."""
