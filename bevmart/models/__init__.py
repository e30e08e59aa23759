"""Statistical models for effect estimation, segmentation, forecasting and scoring."""
