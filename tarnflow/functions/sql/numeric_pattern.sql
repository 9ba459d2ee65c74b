' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'
