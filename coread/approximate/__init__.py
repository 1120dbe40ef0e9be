"""Approximate algorithms that accept a bounded error for much lower compute or storage cost."""
