SELECT r.file_id, r.id, r.modifiedOn, r.co2, r.barrels08, r.comb08
FROM vehicle_rows r JOIN vehicle_first f ON r.id = f.id AND r.load_date > f.first_load
WHERE NOT EXISTS (
  SELECT 1 FROM bronze_vehicles b WHERE b.id = r.id AND b =
      {'id': r.id, 'make': r.make, 'model': r.model, 'basemodel': r.basemodel,
       'year': r.year, 'VClass': r.VClass, 'drive': r.drive, 'trany': r.trany,
       'cylinders': r.cylinders, 'displ': r.displ, 'fuelType': r.fuelType, 'fuelType1': r.fuelType1,
       'fuelType2': r.fuelType2, 'atvType': r.atvType, 'evMotor': r.evMotor, 'eng_dscr': r.eng_dscr,
       'city08': r.city08, 'highway08': r.highway08, 'comb08': r.comb08, 'co2': r.co2,
       'barrels08': r.barrels08, 'fuelCost08': r.fuelCost08, 'youSaveSpend': r.youSaveSpend, 'feScore': r.feScore,
       'ghgScore': r.ghgScore, 'phevBlended': r.phevBlended, 'startStop': r.startStop, 'guzzler': r.guzzler,
       'mfrCode': r.mfrCode, 'engId': r.engId, 'UCity': r.UCity, 'UHighway': r.UHighway,
       'city08U': r.city08U, 'highway08U': r.highway08U, 'comb08U': r.comb08U, 'co2TailpipeGpm': r.co2TailpipeGpm,
       'cityA08': r.cityA08, 'highwayA08': r.highwayA08, 'combA08': r.combA08, 'barrelsA08': r.barrelsA08,
       'co2A': r.co2A, 'co2TailpipeAGpm': r.co2TailpipeAGpm, 'fuelCostA08': r.fuelCostA08, 'ghgScoreA': r.ghgScoreA,
       'rangeA': r.rangeA, 'cityE': r.cityE, 'highwayE': r.highwayE, 'combE': r.combE,
       'charge240': r.charge240, 'lv4': r.lv4, 'pv4': r.pv4, 'hlv': r.hlv,
       'hpv': r.hpv, 'trans_dscr': r.trans_dscr, 'sCharger': r.sCharger, 'tCharger': r.tCharger,
       'c240Dscr': r.c240Dscr, 'createdOn': r.createdOn, 'modifiedOn': r.modifiedOn})
