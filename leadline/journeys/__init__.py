"""Customer journey analytics: time from lead to visit and sale, and conversion attribution."""
