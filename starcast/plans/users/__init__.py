"""Jobs that measure and explain how user ratings deviate from the consensus rating."""
