"""Query plan patterns that keep work balanced across the cluster under data skew."""
