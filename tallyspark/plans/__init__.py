"""Report plans: DataFrame-to-DataFrame functions over normalized tables."""
