"""Jobs over the purchase log: cleaning, splitting, features, profiling, models."""
