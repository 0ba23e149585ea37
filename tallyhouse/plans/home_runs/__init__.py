"""Analysis of home run tracking data by contact type, ballpark, batter and weather."""
