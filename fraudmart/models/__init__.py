"""Machine learning and statistical scores that complement the fixed rules."""
