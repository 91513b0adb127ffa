"""Account health scoring, score history and segmentation."""
