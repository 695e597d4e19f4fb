"""Layer builders and multi-step jobs composed from the operators."""
