"""Jobs that analyse review and tip text and predict star ratings from it."""
