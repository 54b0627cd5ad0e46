SELECT * FROM lowest_staged
