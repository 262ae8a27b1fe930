SELECT DISTINCT material FROM plant_headers WHERE linked AND plnty = 'N' AND material <> ''
