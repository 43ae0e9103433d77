"""Approximate queries using compact, mergeable sketches, for cases where exact results would shuffle every key."""
